-- The files that no scene names, in the landing zone or as their raw zone copy.
SELECT path, modified_on
FROM scene_files
ANTI JOIN (SELECT unnest([image_path, response_meta_path]) AS named FROM satellite_metadata)
    ON replace(named, '/landing/', '/raw_zone/') = replace(path, '/landing/', '/raw_zone/')
