-- uses: clean_published_panel
SELECT unnest(generate_series(min(fy), max(fy)))::INT AS fy FROM clean_published_panel
