-- The statistics of every scene whose files are readable.
-- uses: measured_scenes
SELECT * EXCLUDE (created_on) FROM measured_scenes
