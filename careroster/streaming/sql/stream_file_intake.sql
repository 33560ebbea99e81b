-- uses: parsed_files
SELECT facility, kind, received_at::DATE AS received_on, count(*) AS files,
    count(*) FILTER (status <> 'ok') AS rejected_files,
    coalesce(sum(good_records), 0)::BIGINT AS good_records,
    coalesce(sum(bad_records), 0)::BIGINT AS bad_records
FROM parsed_files
GROUP BY ALL
