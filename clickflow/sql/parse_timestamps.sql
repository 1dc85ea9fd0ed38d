SELECT event_id, user_id, session_id, event_type, product_id, category, price,
       CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                               ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)
       END AS event_timestamp,
       source_file, landed_at
FROM raw_events
