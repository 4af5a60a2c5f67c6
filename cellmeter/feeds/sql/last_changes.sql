SELECT * FROM {{valid_changes}}
QUALIFY change_no = max(change_no) OVER (PARTITION BY source_table, row_key)
