"""DuckDB reference query for payload screening. DuckDB can inspect raw bytes but cannot open ZIP files."""

# Bodies are matched as hex strings; for example, `[46]8` matches H or h.
_HTML_PREFIX_PATTERN = (
    "^(20|09|0D|0A)*3C(21[46]4[46]F[46]3[57]4[57]9[57]0[46]520)?[46]8[57]4[46]D[46]C"
)

PAYLOAD_SCREENING = f"""
SELECT feed, file_name, octet_length(body) AS body_bytes,
    coalesce(prefix(hex(body), hex('PK')), false) AS starts_pk,
    coalesce(contains(content_type, 'text/html'), false) AS html_type,
    coalesce(regexp_matches(hex(body), '{_HTML_PREFIX_PATTERN}'), false) AS html_body,
    CASE
        WHEN coalesce(http_status, 200) <> 200 THEN 'bad_status'
        WHEN body IS NULL OR body_bytes = 0 THEN 'no_body'
        WHEN html_type OR html_body THEN 'web_page'
        WHEN starts_pk THEN 'accepted'
        ELSE 'not_zip'
    END AS verdict
FROM archives
"""
