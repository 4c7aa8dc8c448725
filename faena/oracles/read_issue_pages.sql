-- One row per listed issue, rank order and repeats kept.
WITH {export_tables}
SELECT issue_pos, id, key, fields FROM listings
