SELECT * EXCLUDE (source_file) FROM {{delivered_trips}}
