-- uses: version_overlap_flags
SELECT CAST(COUNT(CASE WHEN neighbour_overlap THEN 1 END) AS BIGINT) AS neighbour_overlaps,
       CAST(COUNT(CASE WHEN strict_overlap THEN 1 END) AS BIGINT) AS strict_overlaps
FROM version_overlap_flags
