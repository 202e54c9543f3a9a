-- prelude: store
SELECT latitude, longitude FROM store WHERE country = 'germany' AND condition = 'pub'
