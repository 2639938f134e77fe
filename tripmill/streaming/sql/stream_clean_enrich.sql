WITH input AS {{valid_canonical_trips}} SELECT * FROM {{keyed_enrichment}}
