SELECT * FROM applications WHERE cus_sex IS NOT NULL AND other_person_type IS NOT NULL
