-- Definitions that the other statements build on.
WITH envelopes AS (
    SELECT 'transaction' AS entity, * FROM transaction_hub
    UNION ALL BY NAME
    SELECT 'itemview' AS entity, * FROM itemview_hub
),
documents AS (
    SELECT *, decode(body) AS json, CASE WHEN json_valid(decode(body)) THEN decode(body) END AS document
    FROM envelopes
),
payloads AS (
    SELECT *, CASE WHEN json_type(document, '$.' || entity) = 'OBJECT'
                   THEN json_extract(document, '$.' || entity) END AS payload
    FROM documents
),
hub_rows AS (
    SELECT *,
           CAST(timezone('UTC', enqueuedtime) AS DATE) AS utc_date,
           CAST(timezone('UTC', deliveredtime) AS DATE) AS delivery_date,
           timezone('UTC', date_trunc('hour', timezone('UTC', enqueuedtime))) AS utc_hour,
           timezone('America/New_York', enqueuedtime) AS wall_clock,
           CASE WHEN json_type(payload, '$.transactionid') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.transactionid' AS BIGINT) END AS transactionid,
           CASE WHEN json_type(payload, '$.customerid') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.customerid' AS BIGINT) END AS customerid,
           CASE WHEN json_type(payload, '$.itemid') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.itemid' AS BIGINT) END AS itemid,
           payload ->> '$.state' AS state,
           CASE WHEN json_type(payload, '$.totalsaleamount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(payload ->> '$.totalsaleamount' AS DOUBLE) END AS totalsaleamount
    FROM payloads
),
hub_messages AS (SELECT DISTINCT ON (entity, partitionid, sequencenumber) * FROM hub_rows),
purchase_rows AS (SELECT * FROM hub_rows WHERE entity = 'transaction'),
view_rows AS (SELECT * FROM hub_rows WHERE entity = 'itemview'),
purchase_messages AS (SELECT * FROM hub_messages WHERE entity = 'transaction'),
view_messages AS (SELECT * FROM hub_messages WHERE entity = 'itemview'),
last_messages AS (
    SELECT * FROM purchase_messages
    WHERE transactionid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY enqueuedtime DESC, partitionid DESC, sequencenumber DESC) = 1
),
-- Every purchase row with each view row that follows it, or with nulls if none does.
follow_ups AS (
    SELECT p.partitionid, p.sequencenumber, p.state, p.utc_date, p.customerid,
           p.itemid AS transaction_item, p.enqueuedtime AS trans_time,
           v.partitionid AS view_partition, v.sequencenumber AS view_number,
           v.itemid AS view_item, v.enqueuedtime AS view_time
    FROM purchase_rows p
    LEFT JOIN view_rows v
      ON v.customerid = p.customerid AND v.itemid <> p.itemid
     AND epoch_us(v.enqueuedtime) - epoch_us(p.enqueuedtime) BETWEEN 0 AND 30000000
),
merged_transactions AS (
    SELECT s.transactionid, m.customerid, m.itemid, m.enqueuedtime AS transactiontime
    FROM stored_transactions s JOIN last_messages m USING (transactionid)
    UNION ALL
    SELECT transactionid, customerid, itemid, transactiontime
    FROM stored_transactions ANTI JOIN last_messages USING (transactionid)
    UNION ALL
    SELECT transactionid, customerid, itemid, enqueuedtime
    FROM last_messages ANTI JOIN stored_transactions USING (transactionid)
    UNION ALL
    SELECT transactionid, customerid, itemid, enqueuedtime FROM purchase_rows WHERE transactionid IS NULL
),
merged_customers AS (
    SELECT customerid, coalesce(streamed, last_transaction) AS last_transaction
    FROM stored_last_transactions
    FULL JOIN (SELECT customerid, max(enqueuedtime) AS streamed FROM purchase_rows GROUP BY ALL) USING (customerid)
    WHERE customerid IS NOT NULL
),
validated_rows AS (
    SELECT *,
           CASE WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty_body'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
                WHEN payload IS NULL THEN 'no_transaction'
                WHEN transactionid IS NULL THEN 'bad_transactionid'
                WHEN customerid IS NULL THEN 'bad_customerid'
                WHEN itemid IS NULL THEN 'bad_itemid'
                WHEN state IS NULL THEN 'bad_state'
                WHEN totalsaleamount IS NULL THEN 'bad_amount'
                ELSE 'accepted' END AS outcome
    FROM purchase_rows
),
frontiers AS (
    SELECT entity, deliveredtime,
           max(max(enqueuedtime)) OVER (
               PARTITION BY entity ORDER BY deliveredtime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM envelopes
    GROUP BY entity, deliveredtime
),
arrivals AS (
    SELECT *, greatest(epoch_us(frontier) - epoch_us(enqueuedtime), 0) AS lateness
    FROM hub_messages JOIN frontiers USING (entity, deliveredtime)
),
-- With one batch per day of delivery, the rows that come when both hubs are already 30 seconds past them.
rows_behind_daily_watermark AS (
    WITH newest AS (
        SELECT today.delivery_date, max(earlier.enqueuedtime) AS newest
        FROM (SELECT DISTINCT delivery_date FROM hub_rows) today
        JOIN hub_rows earlier ON earlier.delivery_date < today.delivery_date
        GROUP BY today.delivery_date, entity
    )
    SELECT entity, partitionid, sequencenumber
    FROM hub_rows
    JOIN (SELECT delivery_date, min(newest) AS clock FROM newest GROUP BY ALL HAVING count(*) = 2) USING (delivery_date)
    WHERE enqueuedtime <= clock - INTERVAL 30 SECONDS
),
named_territories AS (SELECT DISTINCT state, territory FROM territories WHERE territory IS NOT NULL),
upload_lines AS (
    SELECT filename, nullif(fields.quoted_state || fields.state, '') AS state,
           nullif(fields.quoted_territory || fields.territory, '') AS territory
    FROM (
        SELECT filename, regexp_extract(line || '|', '^(?:"([^"]*)"|([^|]*))\|(?:"([^"]*)"|([^|]*))',
                                        ['quoted_state', 'state', 'quoted_territory', 'territory']) AS fields
        FROM (SELECT filename, unnest(regexp_split_to_array(filetext, '\r?\n')[2:]) AS line FROM territory_files)
        WHERE trim(line) <> ''
    )
)
