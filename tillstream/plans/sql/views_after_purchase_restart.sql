-- A restart leaves no trace in the result.
SELECT territory, customerid, transaction_item, view_item, view_time, trans_time
FROM follow_ups JOIN territories USING (state)
