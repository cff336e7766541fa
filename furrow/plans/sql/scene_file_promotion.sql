-- The files in the raw store, by checksum.
SELECT replace(f.path, '/landing/', '/raw_zone/') AS path, f.path AS source_path,
       octet_length(content) AS size_bytes, md5(content) AS content_md5
FROM scene_files f
QUALIFY f.path = min(f.path) OVER (PARTITION BY replace(f.path, '/landing/', '/raw_zone/'))
