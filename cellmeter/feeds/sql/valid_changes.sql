-- change_no counts each row's changes in the order in which they apply.
SELECT *,
       row_number() OVER (PARTITION BY source_table, row_key ORDER BY msg_offset, partition_no, topic) AS change_no
FROM {{judged_changes}}
WHERE status = 'valid'
