"""DuckDB SQL that ranks the top collocations per language by enumerating every n-gram."""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
frequent AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 6) sizes(size))
    GROUP BY 1, 2 HAVING f >= 100
),
candidates AS (SELECT *, array_to_string(words, ' ') AS phrase FROM frequent WHERE len(words) > 1),
cuts AS (
    SELECT whole.lang, phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * whole.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[: cut]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1 :]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) totals ON totals.lang = whole.lang
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = whole.lang AND longer.f = whole.f AND len(longer.words) > len(whole.words)
            AND contains(' ' || longer.phrase || ' ', ' ' || whole.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts QUALIFY rank <= 2000
"""
