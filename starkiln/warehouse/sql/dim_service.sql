SELECT business_id,
    coalesce(regexp_full_match(COLUMNS('flag_(.*)'), '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*'), false) AS "\1",
    CASE WHEN term IS NULL THEN 'undefined' WHEN contains(term, '''') THEN '' ELSE term END AS wifi
FROM (
    SELECT business_id,
        attributes.ByAppointmentOnly AS flag_by_appointment_only,
        attributes.OutdoorSeating AS flag_outdoor_seating,
        attributes.BusinessAcceptsCreditCards AS flag_accepts_credit_cards,
        regexp_replace(regexp_replace(regexp_replace(attributes.WiFi, '^u''', ''), '^''', ''), '''$', '') AS term
    FROM businesses
)
