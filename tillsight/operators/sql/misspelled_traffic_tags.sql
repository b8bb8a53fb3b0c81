-- The spellings of source, campaign and device that differ from their clean form.
SELECT
    tag,
    stored_as,
    nullif(nullif(nfc_normalize(lower(trim(stored_as, ' '))), ''), 'null') AS cleaned_to,
    count(*) AS sessions,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM website_sessions
UNPIVOT (stored_as FOR tag IN (utm_source, utm_campaign, device_type))
WHERE stored_as IS DISTINCT FROM cleaned_to
GROUP BY ALL
