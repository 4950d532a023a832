-- The names that a valid label can have.
SELECT unnest([
    'person_name', 'business_name', 'phone_number', 'address', 'street_name', 'city', 'neighborhood',
    'lat_lon_cord', 'zip_code', 'borough', 'school_name', 'color', 'car_make', 'city_agency', 'area_of_study',
    'subject_in_school', 'school_level', 'college_name', 'website', 'building_classification', 'vehicle_type',
    'location_type', 'park_playground', 'other'
]) AS semantic_type
