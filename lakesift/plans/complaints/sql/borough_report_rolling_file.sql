${from_rolling_file}
${report_by_borough}
