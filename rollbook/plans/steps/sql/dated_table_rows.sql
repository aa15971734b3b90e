SELECT report_id, page, row_no, state_id, fy, cells FROM report_rows JOIN report_plan USING (report_id)
