WITH {eligible}, {audits}
SELECT rule, auction_id FROM listing_audit
