SELECT * EXCLUDE (line_no, line_text, reason) FROM export_records WHERE reason IS NULL
