-- Every landed file with the parts of its name; batch_ts is null if it cannot be loaded.
SELECT
    *,
    batch_date || '_' || batch_time AS batch_id,
    CASE WHEN batch_date >= '0001' AND batch_time SIMILAR TO '([01].|2[0-3])-[0-5].-[0-5].' THEN
        to_timestamp(epoch(try_strptime(batch_id, '%Y-%m-%d_%H-%M-%S')))
    END AS batch_ts
FROM (
    SELECT *, unnest(regexp_extract(
        path,
        '^[^\r\n]*?/([0-9]{4})-([0-9]{2})/([^\r\n]+)__'
            || '([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2}-[0-9]{2}-[0-9]{2})\.(?:parquet|csv)$',
        ['folder_year', 'folder_month', 'source', 'batch_date', 'batch_time']
    ))
    FROM landing_files
    WHERE path NOT LIKE '%/'
)
