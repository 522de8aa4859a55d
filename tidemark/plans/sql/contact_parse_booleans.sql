WITH cells AS (
  UNPIVOT (SELECT "IsDeleted", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "IsEmailBounced", "pi__Needs_Score_Synced__c", "pi__pardot_hard_bounced__c", "Do_Not_Email__c", "Capitalization_Issue__c", "Dialpad__IsCreatedFromDialpad__c", "Powerdial__c" FROM contact_export) ON "IsDeleted", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "IsEmailBounced", "pi__Needs_Score_Synced__c", "pi__pardot_hard_bounced__c", "Do_Not_Email__c", "Capitalization_Issue__c", "Dialpad__IsCreatedFromDialpad__c", "Powerdial__c" INTO NAME "column" VALUE value
)
SELECT "column", value, (CASE WHEN lower(trim(value)) = 'true' THEN true WHEN lower(trim(value)) = 'false' THEN false WHEN value = '1' THEN true WHEN value = '0' THEN false END) IS NOT NULL AS ok, CASE WHEN lower(trim(value)) = 'true' THEN true WHEN lower(trim(value)) = 'false' THEN false WHEN value = '1' THEN true WHEN value = '0' THEN false END AS parsed
FROM (SELECT DISTINCT "column", value FROM cells WHERE value IS NOT NULL AND value <> '')
