SELECT account_uuid,
    ('0x' || md5(account_uuid)[1:15])::BIGINT AS hash_left,
    ('0x' || md5(account_uuid)[18:32])::BIGINT AS hash_right
FROM dim_account
