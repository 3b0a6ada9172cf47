SELECT rule_set, priority, label, keyword, count(place) AS matched,
       count(*) FILTER (place = 1) AS won, count(*) FILTER (winning_label <> label) AS overruled
FROM (SELECT DISTINCT * FROM area_rules) LEFT JOIN $rule_matches USING (rule_set, priority, label, keyword)
GROUP BY ALL
