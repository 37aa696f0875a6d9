SELECT partitionid, sequencenumber, transactionid, outcome FROM validated_rows
