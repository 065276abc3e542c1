SELECT file_name, line_no, reason, line_text FROM export_records WHERE reason IS NOT NULL
