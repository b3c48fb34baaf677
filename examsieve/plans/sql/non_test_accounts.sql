SELECT person_id, list_index, email
FROM contacts
QUALIFY row_number() OVER (
            PARTITION BY person_id ORDER BY list_index DESC, email DESC NULLS LAST
        ) = 1
    AND NOT suffix(email, '@staff.example.com')
    AND NOT suffix(email, '@qa.example.com')
    AND NOT suffix(email, '@throwaway.example.net')
