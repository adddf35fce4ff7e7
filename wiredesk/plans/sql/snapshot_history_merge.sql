SELECT window_start, label AS category, n AS count, run_id, written_at FROM snapshot_rows WHERE folder = 'by_window'
QUALIFY row_number() OVER (PARTITION BY window_start, label ORDER BY written_at DESC, line_id DESC) = 1
