-- uses: clean_published_panel
SELECT * FROM clean_published_panel WHERE fy = 2026
