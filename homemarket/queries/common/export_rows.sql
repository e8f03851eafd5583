SELECT
    * EXCLUDE (header, fields),
    fields[list_position(header, 'ListingKey')] AS listing_key,
    fields[list_position(header, 'PropertyType')] AS property_type,
    fields[list_position(header, 'PropertySubType')] AS property_sub_type,
    fields[list_position(header, 'City')] AS city,
    fields[list_position(header, 'CountyOrParish')] AS county_or_parish,
    fields[list_position(header, 'PostalCode')] AS postal_code,
    fields[list_position(header, 'ListOfficeName')] AS list_office_name,
    fields[list_position(header, 'ListingContractDate')] AS listing_contract_date,
    fields[list_position(header, 'CloseDate')] AS close_date,
    fields[list_position(header, 'OriginalListPrice')] AS original_list_price,
    fields[list_position(header, 'ListPrice')] AS list_price,
    fields[list_position(header, 'ClosePrice')] AS close_price,
    fields[list_position(header, 'LivingArea')] AS living_area,
    fields[list_position(header, 'DaysOnMarket')] AS days_on_market,
    fields[list_position(header, 'Latitude')] AS latitude,
    fields[list_position(header, 'Longitude')] AS longitude,
    fields[list_position(header, 'BasementYN')] AS basement_yn,
    fields[list_position(header, 'PublicRemarks')] AS public_remarks
FROM {export_fields}
