SELECT voucher_no, sequence_no, created, actual, account_sk, cost_centre_sk, time_sk
FROM postings
WHERE voucher_no IS NOT NULL AND sequence_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY voucher_no, sequence_no
    ORDER BY created DESC NULLS LAST, actual DESC NULLS LAST, account_sk DESC NULLS LAST,
             cost_centre_sk DESC NULLS LAST, time_sk DESC NULLS LAST) = 1
