${from_yearly_files}
${report_by_zip}
