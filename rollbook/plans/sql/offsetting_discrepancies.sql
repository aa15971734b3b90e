-- uses: first_gaps
WITH offsets AS (
    SELECT g.state_id, g.county_id AS gaining_county_id, l.county_id AS losing_county_id, g.fy, g.diff
    FROM first_gaps g
    JOIN first_gaps l ON l.state_id = g.state_id AND l.fy = g.fy AND l.diff = -g.diff
    WHERE g.diff >= 5
)
SELECT a.*, b.diff AS next_diff
FROM offsets a
JOIN offsets b USING (state_id, gaining_county_id, losing_county_id)
WHERE b.fy = a.fy + 1
