SELECT attribute, raw_value, count(*) AS business_count,
    coalesce(if(
        attribute = 'WiFi',
        regexp_full_match(raw_value, '(u'')?''?(free|no|paid)''?'),
        regexp_full_match(raw_value, '(?i)[\s\v]*(t|true|y|yes|1|f|false|n|no|0)[\s\v]*')
    ), false) AS understood
FROM (SELECT attributes.* FROM businesses) UNPIVOT INCLUDE NULLS (raw_value FOR attribute IN (COLUMNS(*)))
GROUP BY attribute, raw_value
