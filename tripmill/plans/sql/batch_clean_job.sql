WITH input AS {{clean_by_file}} SELECT * FROM {{batch_enrichment}}
