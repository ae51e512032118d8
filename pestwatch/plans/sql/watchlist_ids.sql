SELECT CAST(pos - 1 AS INTEGER) AS rule_pos, rules[pos].taxon.id AS taxon_id
FROM (SELECT results[1].project_observation_rules AS rules FROM project_responses WHERE project_id = 71863) t,
     range(1, coalesce(len(rules), 0) + 1) AS g(pos)
WHERE rules[pos].taxon.id IS NOT NULL AND rules[pos].taxon.id <> 0
