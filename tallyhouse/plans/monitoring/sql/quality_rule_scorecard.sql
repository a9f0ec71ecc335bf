SELECT feed, rule, rule_order::INTEGER AS rule_order,
       count(*) FILTER (outcome) AS passed,
       count(*) FILTER (NOT outcome) AS failed,
       count(*) FILTER (outcome IS NULL) AS undecided,
       count(*) FILTER (rejection_reason = rule) AS named
FROM (
    SELECT feed, rejection_reason, unnest(map_keys(passes)) AS rule, unnest(map_values(passes)) AS outcome,
           generate_subscripts(map_keys(passes), 1) AS rule_order
    FROM kept_verdicts
)
GROUP BY ALL
