SELECT f.* FROM report_fragments f JOIN report_plan USING (report_id) WHERE page BETWEEN first_page AND last_page
