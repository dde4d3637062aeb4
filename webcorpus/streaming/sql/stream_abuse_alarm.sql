-- uses: ten_minute_counts
SELECT cluster_name, period_start, detections, nodes FROM ten_minute_counts WHERE detections > 10
