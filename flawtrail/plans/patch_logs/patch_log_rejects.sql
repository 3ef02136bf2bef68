SELECT repo_path, page_no, piece_no, reason, header FROM {{log_pieces}} WHERE reason IS NOT NULL
