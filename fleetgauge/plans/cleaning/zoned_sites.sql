-- The sites, with a time zone only where it is exactly an IANA name.
SELECT site_id, site_name, CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone END AS time_zone
FROM sites
