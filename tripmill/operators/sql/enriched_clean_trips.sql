-- Clean trips with zones and measures.
WITH input AS {{clean_trips}} SELECT * FROM {{keyed_enrichment}}
