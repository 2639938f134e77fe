WITH input AS (FROM trips) SELECT * FROM {{batch_enrichment}}
