WITH sound AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), usable AS (
    SELECT * FROM sound
    WHERE len(vector) = (SELECT len(vector) FROM sound GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), prototypes AS (
    SELECT label AS prototype_label, list(mean ORDER BY place) AS prototype
    FROM (
        SELECT label, place, avg(x) AS mean
        FROM (
            SELECT label, unnest(vector) AS x, unnest(range(len(vector))) AS place FROM usable WHERE label IS NOT NULL
        )
        GROUP BY ALL
    )
    GROUP BY label
    HAVING bool_or(mean <> 0)
), cosines AS (
    SELECT vec_id, prototype_label, list_cosine_similarity(vector, prototype) AS cosine FROM usable, prototypes
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, prototype_label)::INT AS rank_no,
    prototype_label, cosine
FROM cosines
QUALIFY rank_no <= 3
