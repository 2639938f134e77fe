"""Data quality audits of the source data and the effects of cleansing."""
