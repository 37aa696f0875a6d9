SELECT filename, state, territory FROM upload_lines
