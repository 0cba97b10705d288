-- Groups of people connected by reviews, by walking out from everyone who has no lower partner.
WITH RECURSIVE human AS (
    SELECT * FROM review_edges
    WHERE author_id NOT IN (SELECT github_user_id FROM bot_ids)
        AND reviewer_id NOT IN (SELECT github_user_id FROM bot_ids)
), links AS (
    SELECT author_id AS user_id, reviewer_id AS partner FROM human UNION SELECT reviewer_id, author_id FROM human
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING min(partner) > user_id
    UNION
    SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE partner > origin
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size, partner_count
FROM (SELECT user_id, min(origin) AS component_id FROM reached GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS partner_count FROM links GROUP BY ALL) USING (user_id)
