-- The stream ends with the same readings as the batch job.
-- uses: collect_job
SELECT * FROM collect_job
