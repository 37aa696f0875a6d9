SELECT partitionid, sequencenumber, utc_date AS datecolumn, transactionid, totalsaleamount,
       CASE WHEN json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.quantity' AS BIGINT) END AS quantity,
       payload ->> '$.coupon' AS coupon, payload ->> '$.giftnote' AS giftnote
FROM purchase_rows
