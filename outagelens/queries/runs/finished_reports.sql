SELECT * FROM report_files
WHERE report IN ('permit', 'trip') AND contains(path, '.xls') AND NOT ends_with(path, '.crdownload')
