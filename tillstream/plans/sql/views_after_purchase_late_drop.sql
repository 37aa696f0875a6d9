SELECT territory, customerid, transaction_item, view_item, view_time, trans_time
FROM follow_ups JOIN territories USING (state)
WHERE view_time IS NOT NULL
  AND ('transaction', partitionid, sequencenumber) NOT IN (FROM rows_behind_daily_watermark)
  AND ('itemview', view_partition, view_number) NOT IN (FROM rows_behind_daily_watermark)
