SELECT s.geonameid AS region_id, lower(c.country) AS country
FROM shapes s JOIN country_info c ON s.geonameid = c.geonameid
WHERE lower(c.country) IN (
  'albania', 'andorra', 'austria', 'belarus', 'belgium', 'bosnia and herzegovina',
  'bulgaria', 'croatia', 'czechia', 'denmark', 'estonia', 'finland', 'france', 'germany',
  'greece', 'hungary', 'iceland', 'ireland', 'italy', 'latvia', 'liechtenstein',
  'lithuania', 'luxembourg', 'malta', 'moldova', 'monaco', 'montenegro', 'netherlands',
  'north macedonia', 'norway', 'poland', 'portugal', 'romania', 'san marino', 'serbia',
  'slovakia', 'slovenia', 'spain', 'sweden', 'switzerland', 'ukraine', 'united kingdom')
