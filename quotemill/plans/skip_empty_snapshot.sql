SELECT * FROM snapshot_fetches WHERE payload <> ''
