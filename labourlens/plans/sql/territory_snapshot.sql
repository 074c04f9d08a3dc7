SELECT * FROM snapshot_mart
