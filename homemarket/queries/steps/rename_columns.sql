SELECT listing_key AS "ListingKey", city AS "City", postal_code AS "PostalCode", close_price AS "ClosePrice"
FROM {typed_sales}
