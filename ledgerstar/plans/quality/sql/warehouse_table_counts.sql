-- uses: warehouse_null_check
SELECT TableName, RecordCount FROM warehouse_null_check
