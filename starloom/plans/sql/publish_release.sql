-- The first release in an empty folder.
SELECT 1 AS release_number, * FROM warehouse_checksums
