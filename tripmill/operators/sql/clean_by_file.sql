-- The batch cleansing.
SELECT DISTINCT * FROM {{valid_trips}}
