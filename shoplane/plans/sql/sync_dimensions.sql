-- uses: dims
SELECT sink_table, id, attrs, updated_ts FROM dims
