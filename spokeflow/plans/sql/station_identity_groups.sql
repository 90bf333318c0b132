-- with: identities
SELECT * FROM identities
