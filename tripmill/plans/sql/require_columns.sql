SELECT * FROM {{complete_trips}}
