SELECT * FROM landed_metadata
