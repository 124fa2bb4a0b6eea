WITH listed AS (
    SELECT pair_id, unnest(range(len(boxes))) AS position, unnest(boxes) AS box FROM image_pairs
), valid AS (
    SELECT pair_id, position, box.x1::DOUBLE AS x1, box.y1::DOUBLE AS y1, box.x2::DOUBLE AS x2,
           box.y2::DOUBLE AS y2, (x2 - x1) * (y2 - y1) AS area
    FROM listed WHERE isfinite(x1 + y1 + x2 + y2) AND isfinite(box.score) AND x2 > x1 AND y2 > y1
)
SELECT a.pair_id, a.position AS box_a, b.position AS box_b,
       greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
           * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS overlap_area,
       overlap_area / (a.area + b.area - overlap_area) AS iou
FROM valid a JOIN valid b ON a.pair_id = b.pair_id AND a.position < b.position
WHERE overlap_area > 0
