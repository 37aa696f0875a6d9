SELECT territory, customerid, transaction_item, view_item, view_time, trans_time
FROM follow_ups JOIN territories USING (state)
WHERE view_time IS NOT NULL
