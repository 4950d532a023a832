-- The five boroughs.
SELECT unnest(['MANHATTAN', 'BROOKLYN', 'BRONX', 'STATEN ISLAND', 'QUEENS']) AS borough
