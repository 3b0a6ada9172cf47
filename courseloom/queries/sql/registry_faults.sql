SELECT source_name, 'unknown_layout' AS fault, layout AS detail FROM site_sources WHERE layout NOT IN ('links', 'cards')
UNION SELECT source_name, 'no_university_name', university_id FROM site_sources WHERE university_name IS NULL
UNION SELECT source_name, 'shared_university', university_id FROM site_sources
      QUALIFY count(*) OVER (PARTITION BY university_id) > 1
UNION SELECT source_name, 'unknown_rule_set', rule_set FROM site_sources ANTI JOIN area_rules USING (rule_set)
      WHERE rule_set IS NOT NULL
UNION SELECT source_name, 'no_listing', source_name FROM site_sources ANTI JOIN listing_urls USING (source_name)
UNION SELECT source_name, 'unknown_source', url FROM listing_urls ANTI JOIN site_sources USING (source_name)
UNION SELECT source_name, 'never_captured', url FROM listing_urls ANTI JOIN page_captures USING (url)
UNION SELECT source_name, 'several_tags', url FROM listing_urls GROUP BY source_name, url HAVING count(DISTINCT tag) > 1
